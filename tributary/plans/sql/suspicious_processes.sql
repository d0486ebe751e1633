WITH p AS (
  SELECT v->>'hostIdentifier' AS hostIdentifier, CAST(v->>'unixTime' AS BIGINT) AS unixTime,
         v->'columns'->>'cmdline' AS cmdline, TRY_CAST(v->'columns'->>'pid' AS INTEGER) AS pid,
         TRY_CAST(v->'columns'->>'start_time' AS BIGINT) AS start_time
  FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'host_processes')
  WHERE (v->'columns'->>'cmdline') <> '' AND NOT contains((v->'columns'->>'cmdline'), 'osquery')
), r AS (
  SELECT *, CASE
    WHEN NOT (contains(cmdline, 'sshd') OR contains(cmdline, 'init') OR contains(cmdline, 'systemd')
              OR contains(cmdline, 'multipathd') OR contains(cmdline, 'amazon') OR contains(cmdline, 'bash')
              OR contains(cmdline, 'syslog') OR contains(cmdline, 'udisksd') OR contains(cmdline, 'snapd')
              OR contains(cmdline, 'chron')) THEN 'unknown_command'
    WHEN (epoch(TIMESTAMPTZ '2026-03-04 00:00:00+00') - start_time) > 86400 THEN 'long_running' END AS reason
  FROM p
)
SELECT hostIdentifier, unixTime, cmdline, pid, start_time, reason FROM r WHERE reason IS NOT NULL
