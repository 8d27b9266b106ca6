SELECT root_id, field_name, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS tokens, len(tokens) AS token_count
FROM sample_docs UNPIVOT (body FOR field_name IN (notes, population_description, super_population_description))
