"""Models trained on the records to impute missing values and detect anomalies."""
