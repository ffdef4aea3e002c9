"""Road-collision analytics and cyclist injury modelling on Apache Spark."""
