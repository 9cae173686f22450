-- From id_position, defines id_offset: how far above the floor each position's id lies.
id_offset AS (
    SELECT src_seq, (sum(gap) OVER (ORDER BY src_seq))::BIGINT AS step
    FROM (
        SELECT src_seq, if(block = lag(block) OVER in_order, src_seq::HUGEINT - lag(src_seq) OVER in_order, 1) AS gap
        FROM (SELECT src_seq, ((src_seq >> 31) + 1) >> 1 AS block FROM id_position)
        WINDOW in_order AS (ORDER BY src_seq)
    )
)
