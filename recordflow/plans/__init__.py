"""Jobs over a folder of tables, one function per report or change.

Each module groups the jobs of one kind of input: `text_jobs` (text corpus), `order_jobs`
(customer and order files), `roster_jobs` (mixed city and user file), `sort_jobs`
(key/value and integer files), `sketch_jobs` (quantiles), `cell_jobs` (versioned cells),
`log_jobs` (access log and warehouse table) and `stream_jobs` (streaming forms). Most jobs
take `(spark, data_dir)`; jobs that write take their input and output locations.
"""
