"""DataFrame operators: combining, pairing, cleaning, profiling, sampling and scoring."""
