SELECT * EXCLUDE (sound) FROM conformed
