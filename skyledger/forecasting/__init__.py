"""Training, evaluation, storage and inference for models that forecast the next reading."""
