SELECT * FROM model_build
