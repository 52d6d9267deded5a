WITH chosen AS (
    SELECT seq, name,
           if(json_type = 'number', regexp_replace(text, '\.0$', ''), text) AS as_string,
           CASE WHEN json_type = 'boolean' THEN if(text = 'true', '1', '0')
                WHEN json_type = 'number' OR regexp_full_match(text, '-?\d+(\.\d+)?') THEN text
           END AS digits,
           try_cast(split_part(digits, '.', 1) AS HUGEINT) AS whole
    FROM payload_members
    WHERE json_type IN ('number', 'string', 'boolean')
      AND regexp_full_match(name, '(?s)pulls|hits|ok|.*_users|c.*')
)
SELECT seq, name, digits::DOUBLE AS as_float, try_cast(whole AS BIGINT) AS as_integer,
       try_cast(whole AS UBIGINT)::DECIMAL(20, 0) AS as_unsigned,
       CASE lower(as_string) WHEN 'true' THEN true WHEN 'false' THEN false
            ELSE digits::DOUBLE <> 0 END AS as_boolean,
       as_string
FROM chosen
