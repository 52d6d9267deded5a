SELECT messages.seq, try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') AS ts
FROM messages
LEFT JOIN payload_members member
  ON member.seq = messages.seq AND name = 'ts'
 AND regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
