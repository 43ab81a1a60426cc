-- uses: delivery_report
SELECT * EXCLUDE (name_rank) REPLACE (
    nullif(library_name, '') AS library_name, nullif(delivery_name_array, '') AS delivery_name_array,
    nullif(kit_array, '') AS kit_array, nullif(species, '') AS species, nullif(service_output, '') AS service_output,
    nullif(readlength_array, '') AS readlength_array, nullif(request_trimming, '') AS request_trimming,
    nullif(request_read, '') AS request_read, nullif(status, '') AS status
)
FROM delivery_report
