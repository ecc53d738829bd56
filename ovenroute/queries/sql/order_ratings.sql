SELECT * FROM valid_marks
