SELECT batch_number, processing_time FROM series
