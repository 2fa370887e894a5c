-- Change types other than Update and Insert.
SELECT change_seq, change_type FROM shipper_changes WHERE change_type NOT IN ('Update', 'Insert')
