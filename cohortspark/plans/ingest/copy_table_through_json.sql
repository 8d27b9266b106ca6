SELECT * FROM sample_info
