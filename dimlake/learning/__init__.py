"""Machine learning on the lake. Predictive models are trained only on data before a cutoff."""
