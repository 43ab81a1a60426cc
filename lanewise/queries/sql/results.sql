-- Each sequencing result once, without its directories.
SELECT DISTINCT * EXCLUDE (rawdata) FROM seq_results
