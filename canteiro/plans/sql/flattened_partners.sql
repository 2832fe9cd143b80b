-- The partner rows of the successful first lookups.
SELECT * EXCLUDE (pass_no) FROM {{looked_up_partners}} WHERE pass_no = 1
