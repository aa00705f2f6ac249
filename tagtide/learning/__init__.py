"""Models trained on posts: classification, clustering, forecasting, topics and word similarity."""
