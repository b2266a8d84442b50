SELECT id AS rel_id, src, texts[3] AS rel_type, texts[4] AS effect, texts[5] AS mechanism,
       ref_count, dst, texts[9] AS biomarkertype, texts[10] AS celllinename, texts[11] AS celltype,
       texts[12] AS changetype, texts[13] AS organ, texts[14] AS organism,
       texts[15] AS quantitativetype, texts[16] AS tissue, texts[17] AS nct_id, texts[18] AS phase
FROM $judged_records
WHERE dataset = 'directed' AND reason IS NULL
