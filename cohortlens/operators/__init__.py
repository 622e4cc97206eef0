"""DataFrame-to-DataFrame operators of the segmentation pipeline."""
