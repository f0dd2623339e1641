SELECT * FROM ${parts/screened_ingress} WHERE good_topic AND good_json AND NOT relayed
