-- Adds `document` to the table `messages`: the object that `value` begins with, as strict JSON, or null.
-- Text that is not strict JSON is split into tokens, requoted, and cut at the brace that completes it.
WITH tokenized AS (
    SELECT *, CASE WHEN NOT json_valid(value) THEN list_transform(
        regexp_extract_all(value, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"''}]+|.'),
        lambda token: CASE
            WHEN token LIKE '''%''' THEN '"' || regexp_replace(replace(token[2:-2], '\''', ''''), '\\?"', '\\"', 'g') || '"'
            ELSE token
        END
    ) END AS tokens
    FROM messages
), completed AS (
    SELECT * EXCLUDE (tokens), CASE WHEN tokens IS NULL THEN value ELSE list_filter(
        list_transform(tokens, lambda token, place: CASE WHEN token = '}' THEN array_to_string(tokens[1:place], '') END),
        lambda head: json_valid(head)
    )[1] END AS strict
    FROM tokenized
)
SELECT * EXCLUDE (strict), CASE WHEN regexp_matches(strict, '^\s*\{') THEN strict::JSON END AS document
FROM completed
