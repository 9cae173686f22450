-- From turns, whose roles and texts are not null: what is read back from their formatted conversations.
marked AS (
    SELECT *, if(role = 'assistant', text, '') AS loss,
        length(if(role = lag(role) OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text),
            '<|turn|>', '<|im_start|>' || role || '<|im_sep|><|im_end|>')) AS marks,
        len(regexp_extract_all(text, '<\\*(/?s>|\|(im_start|im_sep|im_end|turn|endoftext)\|>)|\[\\*/?INST\]'))
            AS escapes
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
    sum(length(loss))::BIGINT AS loss_chars,
    sha256(string_agg(loss, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
    sum(length(text) + marks + escapes)::BIGINT AS formatted_chars
FROM marked
GROUP BY conv_id
