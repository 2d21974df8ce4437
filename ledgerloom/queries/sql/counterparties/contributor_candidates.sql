SELECT * FROM {{ranked_labels(labelled_lines=anomalous_lines)}}
