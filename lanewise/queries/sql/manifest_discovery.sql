-- uses: manifest_headers, manifest_records, manifest_locations, manifest_rejects
SELECT manifest_name,
       CASE WHEN NOT starts_with(manifest_name, 'LIMS') THEN 'ignored'
            WHEN manifest_name IN (SELECT manifest_name FROM manifest_headers) THEN 'usable'
            ELSE 'unreadable' END AS state,
       (SELECT count(*) FROM manifest_records r WHERE r.manifest_name = f.manifest_name) AS n_records,
       (SELECT count(*) FROM manifest_locations l WHERE l.manifest_name = f.manifest_name) AS n_locations,
       (SELECT count(*) FROM manifest_rejects x WHERE x.manifest_name = f.manifest_name) AS n_rejects,
       (
           SELECT min(o.manifest_name) FROM manifest_files o
           WHERE o.csv_text = f.csv_text AND o.manifest_name < f.manifest_name
             AND starts_with(o.manifest_name, 'LIMS') AND starts_with(f.manifest_name, 'LIMS')
       ) AS copy_of
FROM manifest_files f
