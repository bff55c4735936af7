SELECT * FROM delivered_marks
