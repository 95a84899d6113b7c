"""The batch jobs: preprocess, load, report, and a restartable refresh that runs them in order."""
