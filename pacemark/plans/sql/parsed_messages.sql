SELECT DISTINCT *,
       CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
FROM topic_messages
