"""Mini-batch forward and backward passes for each network, executed inside Spark tasks."""
