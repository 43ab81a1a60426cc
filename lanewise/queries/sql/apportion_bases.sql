-- uses: results
-- A share is cut after its fifth place in integer arithmetic, and then rounded to four.
WITH cut AS (
    SELECT seq_idx, nullif(readlength_1::BIGINT + readlength_2, 0) AS length,
           totalbases::HUGEINT * readlength_1 * 100000 // length AS first_share,
           totalbases::HUGEINT * readlength_2 * 100000 // length AS second_share
    FROM results
)
SELECT seq_idx,
       round(first_share::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(24, 4) AS totalbases_1,
       round(second_share::DECIMAL(30, 0) * 0.00001, 4)::DECIMAL(24, 4) AS totalbases_2
FROM cut
