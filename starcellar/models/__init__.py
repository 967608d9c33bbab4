"""Machine learning jobs on sales data: forecasting, segmentation, recommendations and master-data matching."""
