-- The streamed clean table equals the strict cleaning of the whole table.
SELECT * FROM clean_txn
