"""Jobs that summarize a week of predictions per cell and recommend sites for new sensors."""
