WITH p AS (
  SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'host_processes'
), f AS (SELECT v, v->'columns' AS c FROM p
         WHERE (v->'columns'->>'cmdline') <> '' AND NOT contains((v->'columns'->>'cmdline'), 'osquery'))
SELECT v->>'name' AS osquery_name, v->>'hostIdentifier' AS hostIdentifier, v->>'calendarTime' AS calendarTime,
       CAST(v->>'unixTime' AS BIGINT) AS unixTime, CAST(v->>'epoch' AS BIGINT) AS epoch,
       CAST(v->>'counter' AS INTEGER) AS counter, CAST(v->>'numerics' AS BOOLEAN) AS numerics,
       v->>'action' AS action, c->>'cmdline' AS cmdline, c->>'cwd' AS cwd, c->>'name' AS name,
       c->>'path' AS path, c->>'root' AS root, c->>'state' AS state,
       TRY_CAST(c->>'pid' AS INTEGER) AS pid, TRY_CAST(c->>'parent' AS INTEGER) AS parent,
       TRY_CAST(c->>'pgroup' AS INTEGER) AS pgroup, TRY_CAST(c->>'threads' AS INTEGER) AS threads,
       TRY_CAST(c->>'nice' AS INTEGER) AS nice, TRY_CAST(c->>'start_time' AS BIGINT) AS start_time,
       TRY_CAST(c->>'disk_bytes_read' AS BIGINT) AS disk_bytes_read,
       TRY_CAST(c->>'disk_bytes_written' AS BIGINT) AS disk_bytes_written,
       TRY_CAST(c->>'resident_size' AS BIGINT) AS resident_size, TRY_CAST(c->>'total_size' AS BIGINT) AS total_size,
       TRY_CAST(c->>'wired_size' AS BIGINT) AS wired_size, TRY_CAST(c->>'system_time' AS BIGINT) AS system_time,
       TRY_CAST(c->>'user_time' AS BIGINT) AS user_time, TRY_CAST(c->>'uid' AS INTEGER) AS uid,
       TRY_CAST(c->>'gid' AS INTEGER) AS gid, TRY_CAST(c->>'euid' AS INTEGER) AS euid,
       TRY_CAST(c->>'egid' AS INTEGER) AS egid, TRY_CAST(c->>'suid' AS INTEGER) AS suid,
       TRY_CAST(c->>'sgid' AS INTEGER) AS sgid, TRY_CAST(c->>'on_disk' AS INTEGER) AS on_disk
FROM f
