SELECT * FROM graded_seconds
