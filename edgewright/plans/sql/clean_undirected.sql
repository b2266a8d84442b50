SELECT id AS rel_id, src, texts[4] AS rel_type, texts[6] AS effect, texts[7] AS mechanism,
       ref_count, dst, texts[11] AS biomarkertype, texts[12] AS celllinename, texts[13] AS celltype,
       texts[14] AS changetype, texts[15] AS organ, texts[16] AS organism,
       texts[17] AS quantitativetype, texts[18] AS tissue
FROM $judged_records
WHERE dataset = 'undirected' AND reason IS NULL
