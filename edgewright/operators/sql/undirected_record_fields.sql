SELECT record_id, fields[1] AS rel_id, fields[2] AS src, fields[3] AS inoutkey,
       fields[4] AS rel_type, fields[5] AS relationship, fields[6] AS effect,
       fields[7] AS mechanism, fields[8] AS ref_count, fields[9] AS dst, fields[10] AS id2,
       fields[11] AS biomarkertype, fields[12] AS celllinename, fields[13] AS celltype,
       fields[14] AS changetype, fields[15] AS organ, fields[16] AS organism,
       fields[17] AS quantitativetype, fields[18] AS tissue
FROM $raw_fields
WHERE dataset = 'undirected' AND fields IS NOT NULL
