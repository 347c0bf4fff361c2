"""Six incident category classifiers, trained on distributed data without collecting it to the driver."""
