-- The incoming company rows in the stored layout.
SELECT * EXCLUDE (batch_no) FROM {{typed_incoming_companies}}
