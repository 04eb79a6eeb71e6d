"""Table operators: games, forum and tweet posts, detection, scoring, text and timelines."""
