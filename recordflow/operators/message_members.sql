-- The top-level members of every message that is a JSON object. Of a repeated key, the last.
SELECT message_id, member.key, member.type, member.value ->> '$' AS text
FROM (
    SELECT message_id, try(decode(value)) AS payload FROM movie_messages
), json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END) AS member
QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
