SELECT seq, topic,
       nullif(regexp_replace(topic, '^stats/usage/(\w+)/\w+/\w+/?$', '\1', 'g'), topic) AS platform,
       nullif(regexp_replace(topic, 'stats/usage/.*/(.*)/.*', '\1', 'g'), topic) AS org,
       nullif(regexp_replace(topic, 'stats/usage/.*/.*/(.*)', '\1', 'g'), topic) AS image
FROM (SELECT seq, regexp_replace(topic, '^/+| +$', '', 'g') AS topic FROM messages)
