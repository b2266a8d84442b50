SELECT (row_number() OVER (ORDER BY length(record) DESC, record_id))::INT AS place,
       record_id, record, length(record)::INT AS record_length
FROM raw_directed
QUALIFY place <= 100
