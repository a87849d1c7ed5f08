"""DataFrame -> DataFrame building blocks shared by the dataset pipelines."""
