-- Every streamed row lands once, unchanged.
SELECT * FROM wq_results
