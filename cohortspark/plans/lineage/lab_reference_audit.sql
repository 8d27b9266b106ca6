WITH named AS (
    SELECT record_id, 'derived_from' AS link_column, derived_from AS target_id, 'derived_ids' AS opposite FROM lab_records
    UNION SELECT record_id, 'derived_ids', unnest(derived_ids), 'derived_from' FROM lab_records
    UNION SELECT record_id, 'donated', unnest(donated), 'donated_by' FROM lab_records
    UNION SELECT record_id, 'donated_by', unnest(donated_by), NULL FROM lab_records
    UNION SELECT record_id, 'used_by', unnest(used_by), 'input_ids' FROM lab_records
    UNION SELECT record_id, 'input_ids', unnest(input_ids), 'used_by' FROM lab_records
    UNION SELECT record_id, 'output_ids', unnest(output_ids), NULL FROM lab_records
),
judged AS (
    SELECT record_id, link_column, target_id,
        CASE
            WHEN NOT EXISTS (FROM lab_records r WHERE r.record_id = l.target_id) THEN 'dangling'
            WHEN opposite IS NOT NULL AND NOT EXISTS (
                FROM named b WHERE b.record_id = l.target_id AND b.target_id = l.record_id AND b.link_column = l.opposite
            ) THEN 'one_sided'
        END AS problem
    FROM named l WHERE record_id IS NOT NULL AND target_id IS NOT NULL
)
SELECT * FROM judged WHERE problem IS NOT NULL
