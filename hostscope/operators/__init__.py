"""DataFrame-in, DataFrame-out operators over the index and its raw inputs."""
