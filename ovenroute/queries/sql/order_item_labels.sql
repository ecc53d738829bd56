SELECT * FROM labelled_lines
