WITH /*pipe_records*/, /*window_counts*/
SELECT * FROM window_counts
