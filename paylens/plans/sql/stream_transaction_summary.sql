-- The streamed summary equals the summary of the whole tables.
SELECT * FROM transaction_summary
