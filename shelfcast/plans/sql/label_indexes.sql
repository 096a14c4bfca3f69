FROM indexed_labels
