-- uses: sequenced_facts
WITH totals AS (
    SELECT analysis_group_idx, library_idx, count(*) AS n_facts, sum(totalbases) AS bases, sum(totalreads) AS reads,
           sum(planned_output) AS planned, sum(n_count) AS uncalled
    FROM sequenced_facts GROUP BY ALL
), thousandths AS (
    SELECT totals.*, [trunc(library_output::DECIMAL(30, 4) * 1000)::HUGEINT, trunc(planned * 1000)::HUGEINT,
                      bases // 1000000, uncalled * 100000 // nullif(bases, 0)] AS amounts
    FROM totals JOIN libraries USING (library_idx)
), printed AS (
    SELECT *, [if(x <= -5, '-', '')
               || format('{:,}.{:02d}', ((abs(x) + 5) // 1000)::BIGINT, ((abs(x) + 5) // 10 % 100)::INT)
               FOR x IN amounts] AS texts
    FROM thousandths
)
SELECT analysis_group_idx, library_idx, n_facts, bases::BIGINT AS totalbases, reads::BIGINT AS totalreads,
       texts[1] AS library_output, texts[2] AS planned_output, texts[3] AS real_output, texts[4] AS n_rate
FROM printed
