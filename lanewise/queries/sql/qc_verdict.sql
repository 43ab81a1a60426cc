-- uses: graded_libraries
SELECT analysis_group_idx, library_idx, qc_result, if(qc_result = '불합격', missed, NULL) AS missed_marks
FROM graded_libraries WHERE as_paired = is_paired AND NOT only_early
