SELECT * FROM raw_surveys WHERE @day("timestamp") BETWEEN DATE '2024-02-26' AND DATE '2024-03-02'
