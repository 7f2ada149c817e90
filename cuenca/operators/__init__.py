"""DataFrame -> DataFrame building blocks shared by the domain plans."""
