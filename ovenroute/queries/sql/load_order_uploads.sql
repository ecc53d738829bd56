-- The wording of reject_reason is free, so that column is left out.
SELECT record_id, file_name, accepted_uploads.record_id IS NOT NULL AS accepted,
       order_id, customer_id, pizza_id, exclusions, extras, order_time
FROM order_uploads LEFT JOIN accepted_uploads USING (record_id)
