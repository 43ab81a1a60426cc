-- uses: service_descriptors
-- Each job that can be reported, with each line of its delivery.
SELECT g.analysis_group_idx, g.service_idx, g.project_idx, d.library_idx, d.request_trimming, d.request_read, d.status
FROM analysis_groups g JOIN delivery_details d USING (auto_delivery_group_idx)
WHERE g.analysis_group_idx NOT IN (SELECT analysis_group_idx FROM service_descriptors WHERE is_conflict)
