SELECT fields[1] AS rel_id, fields[2] AS src, fields[3] AS rel_type, fields[4] AS effect,
       fields[5] AS mechanism, fields[6] AS ref_count, fields[7] AS dst, fields[8] AS id2,
       fields[9] AS biomarkertype, fields[10] AS celllinename, fields[11] AS celltype,
       fields[12] AS changetype, fields[13] AS organ, fields[14] AS organism,
       fields[15] AS quantitativetype, fields[16] AS tissue, fields[17] AS nct_id,
       fields[18] AS phase
FROM $raw_fields
WHERE dataset = 'directed' AND fields IS NOT NULL
