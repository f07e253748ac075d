-- topic positions read more than once
SELECT msg_partition, msg_offset, count(*) AS copies FROM metric_log GROUP BY ALL HAVING count(*) > 1
