SELECT source_file, VendorID, sum(total_amount) AS total_amount_sum FROM trips GROUP BY ALL
