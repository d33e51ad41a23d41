-- Every message of the topic exactly once, as stored.
SELECT * FROM post_messages
