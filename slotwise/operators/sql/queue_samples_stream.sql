-- Once every line has arrived, the streamed samples equal the batch samples.
SELECT * FROM ({queue_samples})
