"""DuckDB reference SQL for the ``datasets`` queries that can be expressed in SQL."""

from clickmill.queries.inputs_sql import LIST_COLUMNS, SAMPLES, encoding_ctes

_BATCHED = """
batched AS (
    SELECT line_id, split, source_file, label,
           (row_number() OVER (PARTITION BY split, source_file ORDER BY line_id) - 1) // 2048 AS batch_no
    FROM samples),
dealt AS (
    SELECT line_id, split, dense_rank() OVER (PARTITION BY split ORDER BY source_file, batch_no) - 1 AS batch_index,
           (batch_index % 5)::INT AS worker
    FROM batched)"""

SCALED_IMAGES = "SELECT image_id, [(pixel / 255)::FLOAT FOR pixel IN pixels] AS pixels, label FROM digit_images"

FILE_BATCHES = f"""
WITH {SAMPLES}, {_BATCHED}
SELECT split, source_file, batch_no, count(*)::INT AS n_samples,
       list(line_id ORDER BY line_id) AS line_ids, list(label ORDER BY line_id) AS labels
FROM batched GROUP BY ALL"""

GLOBAL_BATCHES = """
WITH placed AS (
    SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS position
    FROM digit_images WHERE split = 'train' AND len(pixels) = 784 AND label BETWEEN 0 AND 9)
SELECT *, position // 384 AS batch_no, (position % 384 // 64)::INT AS worker,
       (count(*) OVER (PARTITION BY position // 384))::INT AS batch_size
FROM placed"""

PADDED_BATCHES = f"""
WITH {encoding_ctes("stored_vocabulary")}, {_BATCHED},
padded AS (
    SELECT line_id, batch_no, feature,
           list_resize(items, max(len(items)) OVER (PARTITION BY split, source_file, batch_no, feature), 0) AS items
    FROM id_lists JOIN batched USING (line_id, split) WHERE kind = 'multi')
SELECT line_id, batch_no, {LIST_COLUMNS} FROM padded GROUP BY ALL"""

WORKER_SHARDS = f"WITH {SAMPLES}, {_BATCHED} SELECT * FROM dealt"

EPOCH_SCHEDULE = f"""
WITH {SAMPLES}, {_BATCHED},
batches AS (SELECT split, worker, batch_index, count(*)::INT AS n_samples FROM dealt GROUP BY ALL),
splits AS (SELECT split, greatest(count(*) // 2048 + 1, 5) // 5 AS n_steps FROM samples GROUP BY split),
epochs AS (
    SELECT split, worker, list(batch_index ORDER BY batch_index) AS own, unnest(range(5))::INT AS epoch
    FROM batches GROUP BY split, worker),
steps AS (SELECT *, unnest(range(n_steps)) AS step FROM epochs JOIN splits USING (split)),
reads AS (
    SELECT split, epoch, worker, step,
           own[(if(split = 'train', epoch * n_steps, 0) + step) % len(own) + 1] AS batch_index
    FROM steps)
SELECT reads.*, n_samples FROM reads JOIN batches USING (split, batch_index)"""
