WITH
-- include scored_submissions
SELECT * EXCLUDE received_at FROM scored
