"""Jobs of ``(spark, source_dir)``: the sales and shipment marts and the shipper history."""
