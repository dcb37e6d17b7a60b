-- However the rides are split into batches, the stream ends with the summary of all of them.
${summary_of_all_rides}
