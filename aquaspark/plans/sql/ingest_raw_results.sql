-- Every delivered row, unchanged.
SELECT * FROM wq_results
