WITH p AS (
  SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'host_processes'
), f AS (
  SELECT msg_offset, v->>'hostIdentifier' AS hostIdentifier, v->'columns'->>'cmdline' AS cmdline,
         v->>'action' AS action, TRY_CAST(v->'columns'->>'start_time' AS BIGINT) AS start_time
  FROM p
), r AS (
  SELECT *, coalesce(cmdline <> '' AND NOT contains(cmdline, 'osquery'), false) AS cleansed,
         NOT (contains(cmdline, 'sshd') OR contains(cmdline, 'init') OR contains(cmdline, 'systemd')
              OR contains(cmdline, 'multipathd') OR contains(cmdline, 'amazon') OR contains(cmdline, 'bash')
              OR contains(cmdline, 'syslog') OR contains(cmdline, 'udisksd') OR contains(cmdline, 'snapd')
              OR contains(cmdline, 'chron'))
         OR coalesce((epoch(TIMESTAMPTZ '2026-03-04 00:00:00+00') - start_time) > 86400, false) AS rule
  FROM f
)
SELECT msg_offset, 'cleansed' AS route, hostIdentifier, cmdline FROM r WHERE cleansed
UNION ALL
SELECT msg_offset, 'suspicious', hostIdentifier, cmdline FROM r WHERE cleansed AND rule
UNION ALL
SELECT msg_offset, 'removed', hostIdentifier, cmdline FROM r WHERE action = 'removed'
